"""Hard negative mining for contrastive training, using exact R-tree search on integer vectors."""
