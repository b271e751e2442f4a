"""Column expressions: text cleaning, typed values and price rules."""
