-- The source systems' codes and spellings, and the labels that the warehouse shows for them.
SELECT MAP {'S': 'Single', 'M': 'Married'} AS statuses,
       MAP {'F': 'Female', 'M': 'Male'} AS crm_genders,
       MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'} AS erp_genders,
       MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'} AS product_lines,
       MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'} AS countries
