"""End-to-end jobs composed from the operators; each returns a lazy DataFrame."""
