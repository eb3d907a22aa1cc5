SELECT entry_id, one_week_cutoff, two_week_cutoff FROM ${normalize_catalog}
