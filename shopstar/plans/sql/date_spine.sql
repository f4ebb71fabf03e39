SELECT * FROM date_spine
