SELECT * FROM ${latest_listing} WHERE contains(industry, '구독서비스')
