"""Column-level helpers for payload decoding, hashing and UTC time arithmetic."""
