"""Individual cleaning steps, each applied to a full table."""
