"""Customer segmentation: k-means and variants, k-medoids, hierarchical clustering, DBSCAN, PCA and MCA."""
