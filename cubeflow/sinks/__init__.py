"""Where jobs write: cube tables, the archive, quarantine and keyed tables."""
