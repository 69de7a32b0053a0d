"""Reusable relational building blocks: top-k, fact pre-aggregation, tree walks, calendar roll-ups."""
