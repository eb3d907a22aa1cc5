SELECT * EXCLUDE (valence_tokens, compound, verdict), verdict AS sentiment FROM ${scored_log}
