"""Jobs that change stored state in order: daily staging loads, the daily mart
refresh, and the one-pass backfill of a range of business dates."""
