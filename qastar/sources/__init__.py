"""Reading raw tables and publishing models as tables."""
