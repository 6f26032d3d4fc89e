"""Reports that traverse reply and word graphs to arbitrary depth."""
