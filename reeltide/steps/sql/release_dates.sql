SELECT entry_id, release_date FROM ${dated_catalog}
