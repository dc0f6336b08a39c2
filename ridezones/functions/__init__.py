"""Column expressions: geometry, ride time text and the message codec."""
