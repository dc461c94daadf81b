"""Compare every job whose output can be expressed in SQL with its reference query."""

import pytest

from layerwatch.plans import (
    archive,
    archive_sql,
    channels,
    channels_sql,
    clusters,
    clusters_sql,
    defects,
    defects_sql,
    histories,
    histories_sql,
    latencies,
    latencies_sql,
    outliers,
    outliers_sql,
    plate,
    plate_sql,
    rankings,
    rankings_sql,
    results,
    results_sql,
    runs,
    runs_sql,
    temperatures,
    temperatures_sql,
)
from layerwatch.streaming import (
    closing,
    closing_sql,
    collectors,
    collectors_sql,
    layers,
    layers_sql,
    monitors,
    monitors_sql,
    repair,
    repair_sql,
    rolling,
    rolling_sql,
    subscribers,
    subscribers_sql,
)
from tests.support.comparing import assert_matches_sql

SQL_BY_JOB = {
    defects.defect_report: defects_sql.DEFECT_REPORT_SQL,
    defects.layer_summary: defects_sql.LAYER_SUMMARY_SQL,
    defects.print_summary: defects_sql.PRINT_SUMMARY_SQL,
    archive.validate_tiles: archive_sql.TILE_VERDICTS_SQL,
    archive.saturated_counts: archive_sql.SATURATED_COUNTS_SQL,
    archive.mask_rasters: archive_sql.MASKED_RASTERS_SQL,
    archive.tile_pixels: archive_sql.TILE_PIXELS_SQL,
    archive.assemble_rasters: archive_sql.ASSEMBLED_RASTERS_SQL,
    archive.stitch_layers: archive_sql.PLATE_IMAGES_SQL,
    archive.tile_archive_upsert: archive_sql.LATEST_CAPTURES_SQL,
    archive.shard_tiles: archive_sql.SHARD_LOADS_SQL,
    histories.layer_windows: histories_sql.LAYER_WINDOWS_SQL,
    histories.layer_gaps: histories_sql.LAYER_GAPS_SQL,
    histories.late_tiles: histories_sql.LATE_TILES_SQL,
    histories.saturation_streaks: histories_sql.SATURATION_STREAKS_SQL,
    outliers.outlier_points: outliers_sql.OUTLIER_POINTS_SQL,
    outliers.outlier_points_padded: outliers_sql.PADDED_OUTLIER_POINTS_SQL,
    outliers.outlier_lists: outliers_sql.OUTLIER_LISTS_SQL,
    outliers.deviation_maps: outliers_sql.DEVIATION_MAPS_SQL,
    outliers.seamless_outliers: outliers_sql.SEAMLESS_OUTLIERS_SQL,
    outliers.sparse_neighbour_means: outliers_sql.NEIGHBOUR_MEANS_SQL,
    outliers.threshold_sweep: outliers_sql.THRESHOLD_SWEEP_SQL,
    outliers.outlier_rule_agreement: outliers_sql.RULE_AGREEMENT_SQL,
    rankings.rank_rows: rankings_sql.RANK_ROWS_SQL,
    rankings.worst_points_per_print: rankings_sql.WORST_POINTS_SQL,
    clusters.point_density: clusters_sql.POINT_DENSITY_SQL,
    clusters.cluster_labels: clusters_sql.CLUSTER_LABELS_SQL,
    clusters.cluster_centroids: clusters_sql.CLUSTER_CENTROIDS_SQL,
    clusters.cluster_parameter_sweep: clusters_sql.PARAMETER_SWEEP_SQL,
    clusters.core_radius_profile: clusters_sql.CORE_RADIUS_PROFILE_SQL,
    clusters.saturated_regions: clusters_sql.SATURATED_REGIONS_SQL,
    plate.plate_clusters: plate_sql.PLATE_CLUSTERS_SQL,
    plate.defect_volumes: plate_sql.DEFECT_VOLUMES_SQL,
    plate.defect_tracks: plate_sql.DEFECT_TRACKS_SQL,
    plate.plate_heatmap: plate_sql.PLATE_HEATMAP_SQL,
    plate.approx_defect_footprint: plate_sql.DEFECT_FOOTPRINT_SQL,
    plate.frequent_defect_pixels: plate_sql.FREQUENT_PIXELS_SQL,
    temperatures.temperature_histogram: temperatures_sql.TEMPERATURE_HISTOGRAM_SQL,
    channels.line_verdicts: channels_sql.LINE_VERDICTS_SQL,
    channels.parse_saturation_lines: channels_sql.SATURATION_ROWS_SQL,
    channels.parse_rank_lines: channels_sql.RANKED_POINTS_SQL,
    channels.duplicate_results: channels_sql.DUPLICATE_RESULTS_SQL,
    channels.release_backlog: channels_sql.RELEASE_BACKLOG_SQL,
    results.result_store_upsert: results_sql.CURRENT_ANSWERS_SQL,
    results.result_lookup: results_sql.RESULT_LOOKUP_SQL,
    results.result_consistency: results_sql.RESULT_CONSISTENCY_SQL,
    latencies.batch_latencies: latencies_sql.BATCH_LATENCIES_SQL,
    latencies.missing_batches: latencies_sql.MISSING_BATCHES_SQL,
    latencies.peak_in_flight: latencies_sql.PEAK_IN_FLIGHT_SQL,
    latencies.pacing_comparison: latencies_sql.PACING_COMPARISON_SQL,
    runs.run_report: runs_sql.RUN_REPORT_SQL,
    runs.run_history: runs_sql.RUN_HISTORY_SQL,
    collectors.collect_saturation_results: collectors_sql.RELEASED_SATURATION_SQL,
    collectors.collect_rank_results: collectors_sql.RELEASED_RANKS_SQL,
    collectors.collect_centroid_results: collectors_sql.RELEASED_CENTROIDS_SQL,
    collectors.live_collector_job: collectors_sql.APPEND_LOG_SQL,
    rolling.rolling_csv_job: rolling_sql.ROLLED_FILES_SQL,
    subscribers.stream_channel_join: subscribers_sql.MATCHED_ANSWERS_SQL,
    closing.run_closing_job: closing_sql.RUN_CLOSINGS_SQL,
    monitors.run_progress: monitors_sql.RUN_PROGRESS_SQL,
    monitors.stream_run_throughput: monitors_sql.MINUTE_THROUGHPUT_SQL,
    monitors.stream_overdue_batches: monitors_sql.OVERDUE_BATCHES_SQL,
    layers.stream_layer_windows: layers_sql.ARRIVAL_WINDOWS_SQL,
    layers.stream_layer_completion: layers_sql.LAYER_COMPLETION_SQL,
    layers.stream_saturation_alerts: layers_sql.SATURATION_ALERTS_SQL,
    repair.stream_late_tile_repair: repair_sql.WINDOW_OUTLIER_COUNTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, made_up_dir, job):
    row_count = assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
    assert row_count > 0 or data_dir != made_up_dir
