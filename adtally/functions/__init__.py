"""Column expressions for the wire format, UTC time arithmetic and click-through rates."""
