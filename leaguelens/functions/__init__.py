"""Column expressions: keys, points, signed text, clamping, exact rounding and JSON paths."""
