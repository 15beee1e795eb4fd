"""Expected output schema of each built-in query."""

EXPECTED_SCHEMAS = {
    "distinct_vectors": "doc_id string, vec_row bigint, n_versions bigint, norm double",
    "seed_centroids": "cluster_id bigint, dim int, doc_id string, vec_row bigint, value double",
    "run_seed_lookup": (
        "run_id bigint, cluster_id bigint, k int, doc_id string, vec_row bigint, accepted boolean"
    ),
    "random_seed_draws": "run_id bigint, cluster_id bigint, k int, doc_id string",
    "farthest_first_seeds": "seed_no int, doc_id string, vec_row bigint, gap double",
    "seed_neighbours": (
        "cluster_id bigint, rank int, seed_doc_id string, doc_id string, distance double"
    ),
    "assign_clusters": (
        "set_name string, vec_row bigint, cluster_id bigint, sweep_cluster_id bigint, "
        "distance double"
    ),
    "cluster_members": (
        "set_name string, cluster_id bigint, page_no bigint, n_members int, cluster_size bigint, "
        "member_ids string"
    ),
    "update_centroids": (
        "set_name string, cluster_id bigint, dim int, value double, cluster_size bigint"
    ),
    "cluster_sse": "set_name string, n_docs bigint, n_clusters int, n_undefined bigint, sse double",
    "centroid_shift": (
        "set_name string, cluster_id bigint, shift double, settled boolean, set_converged boolean"
    ),
    "cluster_silhouette": (
        "set_name string, cluster_id bigint, n_docs bigint, silhouette double, "
        "set_silhouette double"
    ),
    "cluster_separation": (
        "set_name string, cluster_id bigint, spread double, rival_id bigint, overlap double, "
        "set_overlap double"
    ),
    "clustering_agreement": (
        "set_a string, set_b string, pairs_a bigint, pairs_b bigint, pairs_both bigint, "
        "adjusted_rand double"
    ),
    "ambiguous_documents": (
        "set_name string, vec_row bigint, doc_id string, cluster_id bigint, "
        "second_cluster_id bigint, margin double"
    ),
    "cluster_outliers": (
        "set_name string, vec_row bigint, doc_id string, cluster_id bigint, distance double, "
        "threshold double"
    ),
    "approx_distance_quantiles": (
        "set_name string, cluster_id bigint, n_docs bigint, p50 double, p90 double, p99 double"
    ),
    "feed_drift": (
        "set_name string, cluster_id bigint, n_posts bigint, n_feed bigint, post_share double, "
        "feed_share double, post_distance double, feed_distance double"
    ),
    "cluster_map": "vec_row bigint, cluster_id bigint, x double, y double",
    "cluster_posts": "post_row bigint, doc_id string, cluster_id bigint, distance double",
    "exact_convergence_fit": (
        "cluster_id bigint, cluster_size bigint, sse double, iterations int, converged boolean"
    ),
    "wide_vector_fit": "post_row bigint, cluster_id bigint, distance double, iterations int",
    "feature_width_sweep": (
        "width int, n_clusters int, iterations int, converged boolean, sse double, purity double"
    ),
    "cluster_top_terms": "cluster_id bigint, rank int, term string, n_posts bigint, score double",
    "cluster_top_tags": "cluster_id bigint, rank int, tag string, n_posts bigint, share double",
    "site_cluster_matrix": (
        "site string, cluster_id bigint, n_posts bigint, site_share double, cluster_share double, "
        "is_main boolean"
    ),
    "cluster_monthly_trend": (
        "month_start date, cluster_id bigint, n_posts bigint, share double, previous_share double"
    ),
    "cluster_exemplars": (
        "cluster_id bigint, rank int, post_row bigint, doc_id string, title string, "
        "distance double"
    ),
    "soft_topic_mixtures": (
        "post_row bigint, doc_id string, topic_id int, weight double, topic_words string, "
        "converged boolean"
    ),
    "sweep_scores": (
        "run_id bigint, k int, n_clusters int, iterations int, converged boolean, sse double, "
        "n_undefined bigint"
    ),
    "iteration_history": (
        "run_id bigint, iteration int, k int, n_clusters int, max_shift double, converged boolean"
    ),
    "random_start_sweep": (
        "run_id bigint, doc_id string, k int, seed_no bigint, cluster_id bigint, distance double"
    ),
    "best_run_per_k": (
        "n_clusters int, n_runs int, run_id bigint, sse double, gain double, is_elbow boolean"
    ),
    "sweep_site_agreement": "run_id bigint, n_docs bigint, purity double, nmi double",
    "consensus_groups": "doc_id string, group_id string, group_size bigint",
    "site_distances": "site string, other_site string, distance double, rank int",
    "off_topic_posts": (
        "post_row bigint, site string, best_site string, own_distance double, best_distance double"
    ),
    "site_classifier": "change_id bigint, site string, predicted_site string",
    "merge_post_feed": "doc_id string, content string, change_id bigint",
    "refresh_idf": "bucket int, old_doc_freq bigint, doc_freq bigint, n_docs bigint, idf double",
    "refresh_assignments": (
        "doc_id string, old_cluster_id bigint, new_cluster_id bigint, outcome string"
    ),
    "warm_start_migration": "old_cluster_id bigint, new_cluster_id bigint, n_docs bigint",
    "validate_dump_files": (
        "file_name string, status string, has_bom boolean, n_posts bigint, n_missing_id bigint, "
        "n_empty_body bigint, n_repeats bigint"
    ),
}
