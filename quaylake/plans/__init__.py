"""Whole jobs: functions of (spark, lake_dir) composing the operators."""
