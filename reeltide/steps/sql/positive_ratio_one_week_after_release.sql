SELECT movie_title, positive_ratio_one_week_after_release FROM ${stream_release_features}
