"""Map each deterministic job to the reference SQL statement that defines its expected output."""

from clickwarden.plans import (
    ban_effects,
    ban_effects_sql,
    behaviour,
    behaviour_sql,
    botnets,
    botnets_sql,
    deny_list,
    deny_list_sql,
    evasion,
    evasion_sql,
    listings,
    listings_sql,
    loads,
    loads_sql,
    messages,
    messages_sql,
    offenders,
    offenders_sql,
    registry,
    registry_sql,
    sites,
    sites_sql,
    spool,
    spool_sql,
    topic,
    topic_sql,
    tuning,
    tuning_sql,
    windows,
    windows_sql,
)
from clickwarden.services import (
    chain,
    chain_sql,
    detection,
    detection_sql,
    enforcement,
    enforcement_sql,
    ingest,
    ingest_sql,
    lookback,
    lookback_sql,
    monitors,
    monitors_sql,
    site_writer,
    site_writer_sql,
)

STATEMENTS = {
    detection.detect_bots_stream: detection_sql.TOPIC_LISTINGS,
    detection.detect_bots_restart: detection_sql.TOPIC_LISTINGS,
    detection.detect_bots_debug_reports: detection_sql.TICK_REPORTS,
    detection.detect_bots_shared_registry: detection_sql.SHARED_REGISTRY_LISTINGS,
    detection.detect_bots_from_commits: detection_sql.BACKLOG_LISTINGS,
    detection.stream_ip_window_stats: detection_sql.TOPIC_WINDOW_STATS,
    site_writer.write_site_spool: site_writer_sql.SITE_LINES,
    ingest.stream_decode_spool: ingest_sql.DECODED_LINES,
    chain.spool_to_registry: chain_sql.SPOOL_LISTINGS,
    chain.site_events_to_registry: chain_sql.SITE_EVENT_LISTINGS,
    listings.replay_listings: listings_sql.REPLAY_LISTINGS,
    listings.event_time_detection: listings_sql.EVENT_TIME_DETECTION,
    listings.repeat_sensitivity: listings_sql.REPEAT_SENSITIVITY,
    listings.listing_impact: listings_sql.LISTING_IMPACT,
    messages.decode_messages: messages_sql.DECODE_MESSAGES,
    messages.quarantine_messages: messages_sql.QUARANTINE_MESSAGES,
    messages.message_field_census: messages_sql.MESSAGE_FIELD_CENSUS,
    messages.routing_key_audit: messages_sql.ROUTING_KEY_AUDIT,
    windows.ip_batch_stats: windows_sql.IP_BATCH_STATS,
    windows.ip_window_stats: windows_sql.IP_WINDOW_STATS,
    windows.bot_windows: windows_sql.BOT_WINDOWS,
    windows.unlisted_window_stats: windows_sql.UNLISTED_WINDOW_STATS,
    windows.top_active_ips: windows_sql.TOP_ACTIVE_IPS,
    loads.merge_ip_stats: loads_sql.MERGE_IP_STATS,
    loads.archive_topic_events: loads_sql.ARCHIVE_TOPIC_EVENTS,
    registry.suppress_listed_events: registry_sql.SUPPRESS_LISTED_EVENTS,
    registry.registry_insert_if_absent: registry_sql.REGISTRY_INSERT_IF_ABSENT,
    registry.registry_expiry_sweep: registry_sql.REGISTRY_EXPIRY_SWEEP,
    evasion.late_event_masking: evasion_sql.LATE_EVENT_MASKING,
    evasion.near_miss_ips: evasion_sql.NEAR_MISS_IPS,
    evasion.subnet_bot_windows: evasion_sql.SUBNET_BOT_WINDOWS,
    evasion.ip_address_audit: evasion_sql.IP_ADDRESS_AUDIT,
    deny_list.registry_listing: deny_list_sql.REGISTRY_LISTING,
    deny_list.registry_change_feed: deny_list_sql.REGISTRY_CHANGE_FEED,
    deny_list.deny_list_blocks: deny_list_sql.DENY_LIST_BLOCKS,
    offenders.repeat_offenders: offenders_sql.REPEAT_OFFENDERS,
    offenders.registry_evidence: offenders_sql.REGISTRY_EVIDENCE,
    ban_effects.ban_collateral: ban_effects_sql.BAN_COLLATERAL,
    ban_effects.ban_relapses: ban_effects_sql.BAN_RELAPSES,
    topic.key_colocation: topic_sql.KEY_COLOCATION,
    topic.partition_health: topic_sql.PARTITION_HEALTH,
    topic.consumer_lag: topic_sql.CONSUMER_LAG,
    spool.spool_sequence_gaps: spool_sql.SPOOL_SEQUENCE_GAPS,
    spool.spool_file_audit: spool_sql.SPOOL_FILE_AUDIT,
    spool.spool_handover_delay: spool_sql.SPOOL_HANDOVER_DELAY,
    spool.compact_spool: spool_sql.COMPACT_SPOOL,
    tuning.profile_sweep: tuning_sql.PROFILE_SWEEP,
    tuning.detector_accuracy: tuning_sql.DETECTOR_ACCURACY,
    tuning.learn_count_threshold: tuning_sql.LEARN_COUNT_THRESHOLD,
    sites.clean_site_traffic: sites_sql.CLEAN_SITE_TRAFFIC,
    sites.arrival_lag_profile: sites_sql.ARRIVAL_LAG_PROFILE,
    sites.traffic_rollup: sites_sql.TRAFFIC_ROLLUP,
    sites.site_traffic_spikes: sites_sql.SITE_TRAFFIC_SPIKES,
    behaviour.ip_peak_bursts: behaviour_sql.IP_PEAK_BURSTS,
    behaviour.ip_behaviour: behaviour_sql.IP_BEHAVIOUR,
    behaviour.ip_sessions: behaviour_sql.IP_SESSIONS,
    behaviour.clicks_without_impression: behaviour_sql.CLICKS_WITHOUT_IMPRESSION,
    behaviour.site_path_surprise: behaviour_sql.SITE_PATH_SURPRISE,
    botnets.lockstep_pairs: botnets_sql.LOCKSTEP_PAIRS,
    botnets.botnet_groups: botnets_sql.BOTNET_GROUPS,
    botnets.hops_from_listed: botnets_sql.HOPS_FROM_LISTED,
    botnets.risk_propagation: botnets_sql.RISK_PROPAGATION,
    enforcement.stream_suppress_listed: enforcement_sql.CLEAN_MESSAGES,
    enforcement.stream_registry_writes: enforcement_sql.CURRENT_ENTRIES,
    lookback.stream_drop_resends: lookback_sql.DEDUPLICATED_EVENTS,
    lookback.stream_click_matches: lookback_sql.CLICK_MATCHES,
    monitors.stream_ip_sessions: monitors_sql.ACTIVITY_SESSIONS,
    monitors.stream_site_minutes: monitors_sql.SITE_MINUTES,
    monitors.stream_reject_alerts: monitors_sql.REJECT_RATES,
}
