"""Writers for reports and catalog tables."""
