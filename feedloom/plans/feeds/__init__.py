"""Jobs on the raw insurance feeds: cleaning, auditing, curation, enrichment and ranking."""
