"""Customer identity resolution across three systems, duplicate records and merged accounts."""
