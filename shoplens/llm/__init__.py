"""Jobs that prepare text for training language models: cleaning, deduplication, scoring, mixing, tokenizing."""
