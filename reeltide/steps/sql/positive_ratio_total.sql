SELECT movie_title, positive_ratio_total FROM ${stream_release_features}
