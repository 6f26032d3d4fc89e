"""Registry of all jobs and reports exposed by the CLI, keyed by name."""

from threadtally.plans.collection import cursors, paging, pulls
from threadtally.plans.community import activity, audiences, mentions, people, posts
from threadtally.plans.estimates import distinct_counts, distributions
from threadtally.plans.graphs import replies, words
from threadtally.plans.ingest import archives, flat_files, lake
from threadtally.plans.loads import deletions, facts, upkeep
from threadtally.plans.models import meanings, predictions, term_shapes
from threadtally.plans.quality import history, lake_checks
from threadtally.plans.schedule import resume, stated_weeks, weekly
from threadtally.plans.trends import rankings, series
from threadtally.plans.wordcounts import daily, phrases, stages, vocabularies
from threadtally.streaming import events, joins, latest_state, sliding_words

_ALL_QUERIES = (
    cursors.ingest_watermark,
    cursors.keyset_page,
    cursors.order_by_base36_id,
    paging.new_since_watermark,
    paging.posts_lost_to_watermark,
    paging.pull_audit,
    paging.refetch_plan,
    pulls.extract_posts_to_archive,
    pulls.interval_bounds,
    archives.extract_interval,
    archives.captures_from_archive,
    archives.validate_archive_lines,
    archives.archive_field_profile,
    archives.award_breakdown,
    flat_files.flatten_archive_to_csv,
    flat_files.convert_csv_to_parquet,
    flat_files.csv_type_hazards,
    lake.ingest_submissions_to_lake,
    lake.ingest_comments_to_lake,
    lake.external_week_table,
    lake.compact_comment_lake,
    facts.load_submission_facts,
    facts.load_comment_facts,
    facts.append_new_facts,
    facts.upsert_submission_facts,
    upkeep.delete_date_range,
    upkeep.repair_stored_wordcounts,
    deletions.purge_deleted_content,
    resume.resume_unfinished_weeks,
    weekly.weekly_run,
    weekly.backfill_weeks,
    stated_weeks.rerun_stated_weeks,
    daily.wordcount_by_date,
    daily.comment_wordcount_by_date,
    daily.wordcount_refresh,
    daily.union_daily_counts,
    phrases.comment_trigram_counts,
    phrases.bigram_collocations,
    phrases.word_cooccurrence,
    stages.dedupe_titles,
    stages.title_terms,
    stages.title_filter_funnel,
    stages.lemma_dictionary_gaps,
    vocabularies.weekly_vocabulary,
    vocabularies.daily_count_vectors,
    vocabularies.daily_term_counts,
    vocabularies.daily_term_bag,
    vocabularies.previous_vocabulary_coverage,
    history.post_change_history,
    history.reconcile_lake_and_facts,
    history.reconcile_wordcounts,
    lake_checks.lake_quality_checks,
    lake_checks.late_arrival_report,
    lake_checks.collection_gaps,
    rankings.top_terms_by_day,
    rankings.trending_terms,
    rankings.distinctive_terms,
    rankings.weekly_term_drift,
    series.term_daily_series,
    series.term_bursts,
    series.term_lifecycle,
    activity.activity_rollup,
    activity.posting_hour_heatmap,
    mentions.term_engagement,
    mentions.cashtag_mentions,
    people.author_leaderboard,
    people.author_retention,
    audiences.subreddit_audience_overlap,
    posts.top_posts_by_week,
    posts.repeated_titles,
    posts.thread_activity,
    replies.comment_thread_depth,
    replies.author_reply_rank,
    words.keyword_graph_rank,
    words.word_clusters,
    distinct_counts.approx_distinct_authors,
    distinct_counts.approx_vocabulary_growth,
    distributions.approx_heavy_terms,
    distributions.approx_engagement_quantiles,
    meanings.title_topics,
    meanings.related_words,
    predictions.flair_classifier,
    predictions.engagement_regression,
    term_shapes.term_count_forecast,
    term_shapes.term_trend_clusters,
    events.stream_hourly_activity,
    events.stream_author_sessions,
    joins.stream_early_comments,
    latest_state.stream_archive_to_lake,
    latest_state.stream_fact_upsert,
    latest_state.stream_wordcount_by_date,
    sliding_words.stream_sliding_word_counts,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
