"""Plans: the mart's tables, reports, checks and incremental maintenance as
DataFrame functions."""
