"""Column expressions: content keys, timestamp layouts, JSON packing, UTC calendar maths."""
