"""Exceptions that callers can handle."""


class InputError(ValueError):
    """An input or option is missing, or is incompatible with the declared configuration or stored data."""


class CountMismatchError(RuntimeError):
    """Output counts don't reconcile with input counts."""
