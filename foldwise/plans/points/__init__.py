"""Labelled 2D points: sampling, threshold metrics, decision trees and nearest neighbours."""
