"""Column expressions: text cleaning, arithmetic, months and row fingerprints."""
