SELECT movie_title, positive_ratio_before_release FROM ${stream_release_features}
