"""Each job against checking SQL run by DuckDB over the same Parquet tables."""

import pytest

from tertulia.operators import activity, conversations, flights, graph, hashtags, messages, neighbourhoods, places, positions, posts, sampling, upsert, users
from tertulia.plans import feed, influence, ingest, network, regional, replies, social
from tertulia.streaming import flights as flight_streams
from tertulia.streaming import messages as message_streams
from tertulia.streaming import posts as post_streams
from tests.oracle import assert_same_rows

CASES = [
    (social.user_activity, users.USER_ACTIVITY_SQL),
    (social.user_activity_rows, users.USER_ACTIVITY_ROWS_SQL),
    (social.user_retweets, users.USER_RETWEETS_SQL),
    (influence.user_influence, users.USER_INFLUENCE_SQL),
    (influence.user_influence_sql, users.USER_INFLUENCE_SQL),
    (influence.user_activity_sql, users.USER_ACTIVITY_SQL),
    (social.influence_with_profiles, users.INFLUENCE_WITH_PROFILES_SQL),
    (social.user_influence_rows, users.USER_INFLUENCE_ROWS_SQL),
    (social.retweeted_authors_unranked, users.RETWEETED_AUTHORS_UNRANKED_SQL),
    (social.retweet_language_flow, users.RETWEET_LANGUAGE_FLOW_SQL),
    (social.follower_growth, users.FOLLOWER_GROWTH_SQL),
    (social.top_retweeted_per_day, users.TOP_RETWEETED_PER_DAY_SQL),
    (social.place_counts, places.PLACE_COUNTS_SQL),
    (social.place_hour_activity, places.PLACE_HOUR_ACTIVITY_SQL),
    (social.place_language_mix, places.PLACE_LANGUAGE_MIX_SQL),
    (social.hashtags_original, hashtags.HASHTAGS_ORIGINAL_SQL),
    (social.hashtags_geo, hashtags.HASHTAGS_GEO_SQL),
    (social.hashtag_daily_trend, hashtags.HASHTAG_DAILY_TREND_SQL),
    (social.hashtags_by_capital, hashtags.HASHTAGS_BY_CAPITAL_SQL),
    (social.post_times, activity.POST_TIMES_SQL),
    (social.hour_day_counts, activity.HOUR_DAY_COUNTS_SQL),
    (social.hourly_profile, activity.HOURLY_PROFILE_SQL),
    (social.hourly_profile_full, activity.HOURLY_PROFILE_FULL_SQL),
    (social.geotagged_posts, posts.GEOTAGGED_POSTS_SQL),
    (social.original_posts, posts.ORIGINAL_POSTS_SQL),
    (social.spanish_texts, posts.SPANISH_TEXTS_SQL),
    (social.post_count, posts.POST_COUNT_SQL),
    (social.duplicate_posts, posts.DUPLICATE_POSTS_SQL),
    (social.language_mix_daily, posts.LANGUAGE_MIX_DAILY_SQL),
    (social.place_top_hashtags, hashtags.PLACE_TOP_HASHTAGS_SQL),
    (social.hashtag_adoption, hashtags.HASHTAG_ADOPTION_SQL),
    (social.retweet_share_by_language, posts.RETWEET_SHARE_BY_LANGUAGE_SQL),
    (social.author_language_drift, users.AUTHOR_LANGUAGE_DRIFT_SQL),
    (social.retweet_decay, users.RETWEET_DECAY_SQL),
    (social.retweet_reach, users.RETWEET_REACH_SQL),
    (social.author_cadence, users.AUTHOR_CADENCE_SQL),
    (social.hashtag_pairs, hashtags.HASHTAG_PAIRS_SQL),
    (social.uniform_sample, sampling.UNIFORM_SAMPLE_SQL),
    (social.region_ratio, sampling.REGION_RATIO_SQL),
    (social.region_fractions, sampling.REGION_FRACTIONS_SQL),
    (regional.region_balanced_sample, sampling.REGION_BALANCED_SAMPLE_SQL),
    (regional.region_sample_audit, sampling.REGION_SAMPLE_AUDIT_SQL),
    (regional.hashtags_balanced, regional.HASHTAGS_BALANCED_SQL),
    (regional.hashtag_representation, regional.HASHTAG_REPRESENTATION_SQL),
    (replies.conversation_threads, conversations.CONVERSATION_THREADS_SQL),
    (replies.reply_quote_network, graph.REPLY_QUOTE_NETWORK_SQL),
    (replies.reply_responsiveness, conversations.REPLY_RESPONSIVENESS_SQL),
    (network.retweet_graph, graph.RETWEET_GRAPH_SQL),
    (network.retweet_edges, graph.RETWEET_EDGES_SQL),
    (network.retweet_vertices, graph.RETWEET_VERTICES_SQL),
    (network.out_degree_centrality, graph.OUT_DEGREE_CENTRALITY_SQL),
    (network.in_degree_centrality, graph.IN_DEGREE_CENTRALITY_SQL),
    (network.vertex_profiles, graph.VERTEX_PROFILES_SQL),
    (network.unprofiled_vertices, graph.UNPROFILED_VERTICES_SQL),
    (network.graph_summary, graph.GRAPH_SUMMARY_SQL),
    (network.graph_in_degrees, graph.GRAPH_IN_DEGREES_SQL),
    (network.graph_out_degrees, graph.GRAPH_OUT_DEGREES_SQL),
    (network.retweet_strength, graph.RETWEET_STRENGTH_SQL),
    (network.self_retweets, graph.SELF_RETWEETS_SQL),
    (network.reciprocal_retweets, graph.RECIPROCAL_RETWEETS_SQL),
    (network.hops_to_top_author, network.HOPS_TO_TOP_AUTHOR_SQL),
    (network.retweet_components, network.RETWEET_COMPONENTS_SQL),
    (network.audience_overlap, neighbourhoods.AUDIENCE_OVERLAP_SQL),
    (network.retweet_triangles, neighbourhoods.RETWEET_TRIANGLES_SQL),
    (network.coordinated_retweets, neighbourhoods.COORDINATED_RETWEETS_SQL),
    (feed.topic_replay, messages.TOPIC_REPLAY_SQL),
    (feed.key_distribution, messages.KEY_DISTRIBUTION_SQL),
    (feed.topic_partition_stats, messages.TOPIC_PARTITION_STATS_SQL),
    (feed.retained_messages, messages.RETAINED_MESSAGES_SQL),
    (feed.parse_flight_messages, messages.PARSE_FLIGHT_MESSAGES_SQL),
    (feed.corrupt_messages, messages.CORRUPT_MESSAGES_SQL),
    (feed.flight_states, flights.FLIGHT_STATES_SQL),
    (feed.flights_in_bbox, flights.FLIGHTS_IN_BBOX_SQL),
    (feed.flight_records, flights.FLIGHT_RECORDS_SQL),
    (feed.flight_sample_per_poll, flights.FLIGHT_SAMPLE_PER_POLL_SQL),
    (feed.flights_per_country, flights.FLIGHTS_PER_COUNTRY_SQL),
    (feed.latest_flight_position, flights.LATEST_FLIGHT_POSITION_SQL),
    (feed.flights_per_poll, flights.FLIGHTS_PER_POLL_SQL),
    (feed.flight_distance_per_day, flights.FLIGHT_DISTANCE_PER_DAY_SQL),
    (feed.flight_tracks, flights.FLIGHT_TRACKS_SQL),
    (feed.aircraft_encounters, positions.AIRCRAFT_ENCOUNTERS_SQL),
    (feed.messages_with_position, feed.MESSAGES_WITH_POSITION_SQL),
    (ingest.posts_latest_upsert, upsert.POSTS_LATEST_UPSERT_SQL),
    (post_streams.stream_retweet_counts, users.USER_RETWEETS_SQL),
    (post_streams.stream_hour_day_counts, activity.HOUR_DAY_COUNTS_SQL),
    (post_streams.stream_hashtag_counts, hashtags.HASHTAGS_ORIGINAL_SQL),
    (post_streams.author_sessions, post_streams.AUTHOR_SESSIONS_SQL),
    (flight_streams.flights_per_minute, flight_streams.FLIGHTS_PER_MINUTE_SQL),
    (message_streams.stream_message_values, messages.MESSAGE_VALUES_SQL),
    (message_streams.flight_consume, message_streams.FLIGHT_CONSUME_SQL),
    (message_streams.dedup_flight_records, message_streams.DEDUP_FLIGHT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_checking_sql(spark, data_root, tables, job, sql):
    data_dir = f"{data_root}/{tables}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
