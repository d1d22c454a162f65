"""Entity resolution: resolve recode rules and find the customer codes that belong to the same business."""
