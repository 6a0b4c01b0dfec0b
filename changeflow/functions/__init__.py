"""Column-expression builders: JSON paths, coercions, time decoders and text helpers."""
