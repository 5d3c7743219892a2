"""Column functions: times, hashes, Base58 addresses and script templates."""
