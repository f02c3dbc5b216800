"""Business logic as DataFrame transformations. Operators do not reference storage paths or publish output."""
