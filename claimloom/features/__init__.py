"""Member, provider and service line feature definitions and their computation from claims."""
