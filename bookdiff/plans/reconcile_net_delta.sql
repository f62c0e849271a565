WITH @snapshot_ctes
SELECT snapshot_date, diff_from_yesterday, all_classes_total AS reconstructed_delta,
  diff_from_yesterday - all_classes_total AS residual FROM metrics
