"""Column expressions for geodesy, UTC timestamps, text normalisation and raw field parsing."""
