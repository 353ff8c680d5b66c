"""Jobs that repair mismatched names, missing values, decreasing totals and backlogs in the feeds."""
