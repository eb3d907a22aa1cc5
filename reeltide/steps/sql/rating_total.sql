SELECT movie_title, rating_total FROM ${stream_release_features}
