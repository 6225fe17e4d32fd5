"""Column expressions: frame parsing, taper, gain, shape and text decoding."""
