"""Reports on the stored daily term counts."""
