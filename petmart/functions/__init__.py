"""Column expressions: cleaning, typed parsing, exact money arithmetic and hashing."""
