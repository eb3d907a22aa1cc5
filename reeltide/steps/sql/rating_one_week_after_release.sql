SELECT movie_title, rating_one_week_after_release FROM ${stream_release_features}
