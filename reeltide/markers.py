"""Fixed values that appear in the data and must be matched exactly."""

# Sentiment labels: positive, negative and neutral.
POSITIVE = "긍정적"
NEGATIVE = "부정적"
NEUTRAL = "중립적"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Placeholders for missing page elements.
NO_HIT_TITLE = "No movie title"
NO_TITLE = "영화 제목 없음"
NO_COUNTRY = "국가 정보 없음"
NO_TEXT = "리뷰 내용 없음"
NO_RATING = "평점 없음"
NO_TIME = "작성 시간 없음"

# Text used on the review site: "country", "Korea" and "hours ago".
COUNTRY_LABEL = "국가"
KOREA = "한국"
HOURS_AGO = "시간전"

# Base URL of the review site, and the prefix of film links in search results.
SITE_ORIGIN = "https://films.example"
FILM_LINK = "/moviedb/main?movieId="

# CSV values treated as null.
MISSING_VALUES = ("", "NA", "NaN", "null")

# Crawl timestamp for the review exports, which don't include one.
EXPORT_CRAWL_TIME = "2023-11-25 16:00:00"

# Group name for a missing genre, distributor or label.
UNKNOWN = "unknown"
