"""Jobs that process the customer and state master file."""
