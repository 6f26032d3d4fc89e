"""Approximate reports built from small, mergeable sketches with bounded error."""
