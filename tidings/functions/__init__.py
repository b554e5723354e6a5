"""Column-level building blocks: text cleaning, dates and dictionary lookups."""
