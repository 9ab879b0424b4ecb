-- Every key surviving cleaning in any coded attribute (a NULL key is one row).
{coded_cleaned_pairs}
SELECT email FROM spine
