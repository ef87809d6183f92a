"""Reading the landed tables with their declared schemas."""
