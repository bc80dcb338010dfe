"""Each query against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows
from tessel.plans import listings, music, products, reviews

CASES = {
    "load_listings": (listings.load_listings, listings.PROPERTIES_SQL),
    "cheapest_listings": (listings.cheapest_listings, listings.CHEAPEST_LISTINGS_SQL),
    "least_viewed_parking_listings": (listings.least_viewed_parking_listings, listings.LEAST_VIEWED_PARKING_SQL),
    "listing_views_stats": (listings.listing_views_stats, listings.VIEWS_STATS_SQL),
    "listings_per_city": (listings.listings_per_city, listings.LISTINGS_PER_CITY_SQL),
    "city_price_stats": (listings.city_price_stats, listings.CITY_PRICE_STATS_SQL),
    "duplicate_listing_names": (listings.duplicate_listing_names, listings.DUPLICATE_LISTING_NAMES_SQL),
    "validate_listing_records": (listings.validate_listing_records, listings.LISTING_PROBLEMS_SQL),
    "load_reviews": (reviews.load_reviews, reviews.LOADED_REVIEWS_SQL),
    "append_review_batches": (reviews.append_review_batches, reviews.LOADED_REVIEWS_SQL),
    "review_join": (reviews.review_join, reviews.REVIEW_PAIRS_SQL),
    "property_avg_rating": (reviews.property_avg_rating, reviews.PROPERTY_AVG_RATING_SQL),
    "property_review_count": (reviews.property_review_count, reviews.PROPERTY_REVIEW_COUNT_SQL),
    "high_rated_reviews": (reviews.high_rated_reviews, reviews.HIGH_RATED_REVIEWS_SQL),
    "city_review_summary": (reviews.city_review_summary, reviews.CITY_REVIEW_SUMMARY_SQL),
    "review_relations_report": (reviews.review_relations_report, reviews.REVIEW_RELATIONS_SQL),
    "orphan_reviews": (reviews.orphan_reviews, reviews.ORPHAN_REVIEWS_SQL),
    "validate_review_lines": (reviews.validate_review_lines, reviews.REVIEW_PROBLEMS_SQL),
    "parse_track_blocks": (music.parse_track_blocks, music.PARSED_BLOCKS_SQL),
    "validate_track_blocks": (music.validate_track_blocks, music.BLOCK_PROBLEMS_SQL),
    "coerce_track_records": (music.coerce_track_records, music.COERCED_RECORDS_SQL),
    "load_tracks": (music.load_tracks, music.LOADED_TRACKS_SQL),
    "rerun_track_load": (music.rerun_track_load, music.LOADED_TRACKS_SQL),
    "append_new_tracks": (music.append_new_tracks, music.APPENDED_TRACKS_SQL),
    "shortest_tracks": (music.shortest_tracks, music.SHORTEST_TRACKS_SQL),
    "shortest_recent_tracks": (music.shortest_recent_tracks, music.SHORTEST_RECENT_TRACKS_SQL),
    "tempo_stats": (music.tempo_stats, music.TEMPO_STATS_SQL),
    "genre_frequency": (music.genre_frequency, music.GENRE_FREQUENCY_SQL),
    "genre_tempo_profile": (music.genre_tempo_profile, music.GENRE_TEMPO_PROFILE_SQL),
    "track_key_conflicts": (music.track_key_conflicts, music.TRACK_KEY_CONFLICTS_SQL),
    "dropped_track_records": (music.dropped_track_records, music.DROPPED_TRACK_RECORDS_SQL),
    "load_products": (products.load_products, products.LOADED_PRODUCTS_SQL),
    "append_product_batch": (products.append_product_batch, products.LOADED_PRODUCTS_SQL),
    "shifted_product_rows": (products.shifted_product_rows, products.SHIFTED_PRODUCT_ROWS_SQL),
    "validate_product_rows": (products.validate_product_rows, products.PRODUCT_PROBLEMS_SQL),
    "duplicate_product_names": (products.duplicate_product_names, products.DUPLICATE_PRODUCT_NAMES_SQL),
    "match_update_commands": (products.match_update_commands, products.MATCH_UPDATE_COMMANDS_SQL),
    "removed_products": (products.removed_products, products.REMOVED_PRODUCTS_SQL),
    "unmatched_update_commands": (products.unmatched_update_commands, products.UNMATCHED_UPDATE_COMMANDS_SQL),
    "update_log_summary": (products.update_log_summary, products.UPDATE_LOG_SUMMARY_SQL),
    "list_update_methods": (products.list_update_methods, products.LIST_UPDATE_METHODS_SQL),
    "load_update_log": (products.load_update_log, products.LOAD_UPDATE_LOG_SQL),
    "late_update_commands": (products.late_update_commands, products.LATE_UPDATE_COMMANDS_SQL),
    "city_spelling_variants": (listings.city_spelling_variants, listings.CITY_SPELLING_VARIANTS_SQL),
    "review_name_near_matches": (reviews.review_name_near_matches, reviews.REVIEW_NAME_NEAR_MATCHES_SQL),
    "update_name_near_matches": (products.update_name_near_matches, products.UPDATE_NAME_NEAR_MATCHES_SQL),
    "review_rating_distribution": (reviews.review_rating_distribution, reviews.REVIEW_RATING_DISTRIBUTION_SQL),
    "comment_words_by_rating": (reviews.comment_words_by_rating, reviews.COMMENT_WORDS_SQL),
    "repeated_review_lines": (reviews.repeated_review_lines, reviews.REPEATED_REVIEWS_SQL),
    "listing_scorecard": (reviews.listing_scorecard, reviews.LISTING_SCORECARD_SQL),
    "comparable_listings": (listings.comparable_listings, listings.COMPARABLE_LISTINGS_SQL),
    "price_per_floor_by_decade": (listings.price_per_floor_by_decade, listings.PRICE_PER_FLOOR_SQL),
    "genre_share_by_year": (music.genre_share_by_year, music.GENRE_SHARE_SQL),
    "track_spelling_duplicates": (music.track_spelling_duplicates, music.TRACK_SPELLINGS_SQL),
}

# Validation queries must also agree on tables that break the loads.
ODD_CASES = [
    "parse_track_blocks",
    "coerce_track_records",
    "load_tracks",
    "append_new_tracks",
    "shortest_tracks",
    "tempo_stats",
    "genre_frequency",
    "track_key_conflicts",
    "dropped_track_records",
    "validate_listing_records",
    "validate_review_lines",
    "validate_product_rows",
    "validate_track_blocks",
    "shifted_product_rows",
    "load_update_log",
    "late_update_commands",
    "list_update_methods",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, sf0001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ["load_tracks", "load_products", "load_reviews", "review_join",
                                  "city_spelling_variants", "review_name_near_matches", "update_name_near_matches",
                                  "duplicate_listing_names", "late_update_commands", "coerce_track_records"])
def test_matches_reference_sql_larger(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
