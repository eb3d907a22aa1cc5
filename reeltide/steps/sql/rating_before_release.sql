SELECT movie_title, rating_before_release FROM ${stream_release_features}
