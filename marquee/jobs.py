"""Registry of named jobs and a small command line to run one.

Every job is a function of ``(spark, data_dir)`` reading the Parquet tables
under ``data_dir``.  List the jobs, or run one and write its result::

    python -m marquee.jobs --list
    python -m marquee.jobs monthly_performance /data/tables /data/out/monthly --format csv
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import audits, box_office, catalog_stats, exercises, films, forecast, lens, listings, modeling, movies, people, recommendations, revenue, similar, titles, weather
from marquee.sources import write_csv
from marquee.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # weather observations
    "max_temperature_by_year": weather.max_temperature_by_year,
    "weather_yearly_summary": weather.weather_yearly_summary,
    "weather_quality_audit": weather.weather_quality_audit,
    "weather_readings_parsed": weather.weather_readings_parsed,
    # rental listings
    "neighborhood_listing_counts": listings.neighborhood_listing_counts,
    "listing_record_shapes": listings.listing_record_shapes,
    "listing_fields_parsed": listings.listing_fields_parsed,
    # box office
    "clean_box_office": box_office.clean_box_office,
    "box_office_distinct_lines": box_office.box_office_distinct_lines,
    "box_office_parsed": box_office.box_office_parsed,
    "studio_blockbuster_counts": box_office.studio_blockbuster_counts,
    "gross_mean_over_all_rows": box_office.gross_mean_over_all_rows,
    "box_office_gross_profile": box_office.box_office_gross_profile,
    "blockbuster_title_labels": box_office.blockbuster_title_labels,
    # title database
    "build_title_catalog": titles.build_title_catalog,
    "titles_typed": titles.titles_typed,
    "imdb_key_audit": titles.imdb_key_audit,
    "title_missing_counts": titles.title_missing_counts,
    "numeric_column_coercion": titles.numeric_column_coercion,
    "title_type_counts": titles.title_type_counts,
    # ratings site
    "lens_catalog_ingest": lens.lens_catalog_ingest,
    "lens_catalog_clean": lens.lens_catalog_clean,
    "movie_rating_stats": lens.movie_rating_stats,
    "user_rating_activity": lens.user_rating_activity,
    "approx_distinct_raters": lens.approx_distinct_raters,
    "movie_tag_sets": lens.movie_tag_sets,
    "keyword_tag_counts": lens.keyword_tag_counts,
    "tag_token_counts": lens.tag_token_counts,
    "site_catalog_value_counts": lens.site_catalog_value_counts,
    "site_catalog_numeric_profile": lens.site_catalog_numeric_profile,
    # merged movie tables and analyses
    "merge_movie_sources": movies.merge_movie_sources,
    "merge_movie_sources_wide": movies.merge_movie_sources_wide,
    "prepare_analysis_table": movies.prepare_analysis_table,
    "encode_feature_table": movies.encode_feature_table,
    "monthly_performance": movies.monthly_performance,
    "top_studio_movies": movies.top_studio_movies,
    "top_studios_by_mean_gross": movies.top_studios_by_mean_gross,
    "performer_leaderboards": movies.performer_leaderboards,
    "month_gross_rating_correlations": movies.month_gross_rating_correlations,
    "genre_performance": movies.genre_performance,
    "gross_rating_linear_fit": movies.gross_rating_linear_fit,
    "gross_histogram": movies.gross_histogram,
    "title_join_fanout": movies.title_join_fanout,
    "unmatched_movie_ids": movies.unmatched_movie_ids,
    "feature_target_correlations": movies.feature_target_correlations,
    "feature_correlation_matrix": movies.feature_correlation_matrix,
    "feature_column_summary": movies.feature_column_summary,
    "minmax_scaled_features": movies.minmax_scaled_features,
    "population_zscores": movies.population_zscores,
    # title catalog statistics and model inputs
    "profile_title_catalog": catalog_stats.profile_title_catalog,
    "catalog_rating_correlations": catalog_stats.catalog_rating_correlations,
    "catalog_numeric_means": catalog_stats.catalog_numeric_means,
    "catalog_exact_medians": catalog_stats.catalog_exact_medians,
    "catalog_approx_medians": catalog_stats.catalog_approx_medians,
    "catalog_modes_with_nulls": catalog_stats.catalog_modes_with_nulls,
    "catalog_modes_non_null": catalog_stats.catalog_modes_non_null,
    "catalog_dispersion": catalog_stats.catalog_dispersion,
    "describe_numeric_columns": catalog_stats.describe_numeric_columns,
    "describe_categorical_columns": catalog_stats.describe_categorical_columns,
    "column_info": catalog_stats.column_info,
    "impute_catalog_medians": catalog_stats.impute_catalog_medians,
    "standardized_catalog_numerics": catalog_stats.standardized_catalog_numerics,
    "label_encoded_categoricals": catalog_stats.label_encoded_categoricals,
    "one_hot_category": catalog_stats.one_hot_category,
    "genre_indicators": catalog_stats.genre_indicators,
    "tokenized_people_lists": catalog_stats.tokenized_people_lists,
    "keyed_train_test_split": catalog_stats.keyed_train_test_split,
    # course exercises
    "driver_timesheet_totals": exercises.driver_timesheet_totals,
    "weather_table_summary": exercises.weather_table_summary,
    "neighbourhood_prices": listings.neighbourhood_prices,
    # people, revenue and checks across tables
    "frequent_collaborators": people.frequent_collaborators,
    "collaboration_distance": people.collaboration_distance,
    "match_box_office_titles": revenue.match_box_office_titles,
    "revenue_driver_strength": revenue.revenue_driver_strength,
    "studio_market_share": revenue.studio_market_share,
    "title_pages": films.title_pages,
    "release_competition": films.release_competition,
    "talent_track_record": films.talent_track_record,
    "dangling_id_audit": audits.dangling_id_audit,
    "title_values_coerced": titles.title_values_coerced,
    # models
    "word2vec_people_embeddings": modeling.word2vec_people_embeddings,
    "rating_model_forest": modeling.rating_model_forest,
    "rating_model_linear": modeling.rating_model_linear,
    "kmeans_movie_clusters": modeling.kmeans_movie_clusters,
    "kmeans_cluster_quality": modeling.kmeans_cluster_quality,
    "movie_recommendations": recommendations.movie_recommendations,
    "recommendation_error": recommendations.recommendation_error,
    "similar_movies": similar.similar_movies,
    "gross_forecast": forecast.gross_forecast,
    "gross_forecast_error": forecast.gross_forecast_error,
    # incremental (streaming) jobs
    "streaming_max_temperature": streaming.streaming_max_temperature,
    "streaming_movie_rating_stats": streaming.streaming_movie_rating_stats,
    "streaming_daily_rating_counts": streaming.streaming_daily_rating_counts,
    "streaming_tag_dedup": streaming.streaming_tag_dedup,
    "ratings_incremental_ingest": streaming.ratings_incremental_ingest,
    "latest_user_ratings": streaming.latest_user_ratings,
}


def describe_jobs() -> str:
    """One line per job: its name and what it returns."""
    return "\n".join(f"{name:34s} {(JOBS[name].__doc__ or '').strip()}" for name in sorted(JOBS))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one named job and write its result (--list shows the jobs).")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    if args.list:
        print(describe_jobs())
        return
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
