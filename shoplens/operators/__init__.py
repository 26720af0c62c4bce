"""Lazy DataFrame operators: sessions, funnels, cohorts, experiments, quality, enrichment, activity."""
