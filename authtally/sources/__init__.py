"""Table readers, the schema registry and topic record handling."""
