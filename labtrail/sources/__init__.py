"""Reading submission logs, labels and rosters, and keeping a stored log up to date."""
