SELECT movie_title, rating_two_week_after_release FROM ${stream_release_features}
