SELECT movie_title, positive_ratio_two_week_after_release FROM ${stream_release_features}
