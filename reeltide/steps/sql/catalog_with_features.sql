SELECT * FROM ${release_features}
