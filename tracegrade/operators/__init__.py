"""Generic DataFrame transformations. They take columns as arguments and contain no exam-specific logic."""
