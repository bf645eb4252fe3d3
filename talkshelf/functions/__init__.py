"""Column expressions and small text helpers that run on executors."""
