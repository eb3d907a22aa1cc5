"""Extract reviews from page snapshots of the review site and audit crawl coverage."""
