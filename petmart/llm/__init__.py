"""Text-corpus jobs: cleaning, deduplicating, scoring, tokenising and archiving documents."""
