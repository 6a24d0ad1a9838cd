"""Reading tables and publishing layers."""
