"""Models trained on the archive and the run logs."""
